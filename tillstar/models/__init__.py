"""Models trained on the star schema: deal outcomes, industry classification, segmentation and forecasting."""
