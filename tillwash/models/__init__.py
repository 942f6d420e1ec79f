"""Cleansing models and rules that are learned from the data rather than hand-coded."""
