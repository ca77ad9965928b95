"""Predict whether a video will still be on the same chart the next day."""
