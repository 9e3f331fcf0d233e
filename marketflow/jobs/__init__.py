"""Batch jobs. Each reads a :class:`~marketflow.market.Market`, writes under one output directory
and returns the stored result. All jobs are safe to rerun, even after an interrupted run.
"""
