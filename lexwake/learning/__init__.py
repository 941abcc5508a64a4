"""Machine learning models trained on a corpus or a position log.

A job that takes an ``output_path`` saves its model to the ``model`` subfolder, applies the saved
model, and writes any evaluation metrics to ``metrics``.
"""
