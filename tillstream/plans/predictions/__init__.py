"""Model-based segmentation, forecasting, prediction and scoring."""
