"""Market data computations, implemented as DataFrame transformations.

Unless documented otherwise, ``trades`` must already be validated (see
:mod:`marketflow.operators.validation`) and have the columns ``seq, ts, symbol, volume, price``.
"Latest" means highest ``seq``; a "close" is the last price by ``ts``, then ``seq``; dates are UTC.
"""
