"""Flight delay models: a classifier with its features and evaluation, effect estimation and airport clustering."""
