"""Prediction, recommendation and forecasting models trained on the tracker's history.

Each model trains only on rows before a cutoff date and scores rows from that date onward, so it can
be evaluated from its own output. All models handle missing or unseen inputs and an empty history.
"""
