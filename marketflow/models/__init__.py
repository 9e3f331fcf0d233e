"""Models trained on market history, evaluated on later holdout dates or by in-sample fit."""
