"""Models trained on log data: forecasting, risk scoring, segmentation and template mining."""
