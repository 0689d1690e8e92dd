"""Scoring, segmentation and response models trained on the feeds."""
