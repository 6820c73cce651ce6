"""Models trained on the event store: customer segmentation, corridor forecasting and card decline scoring."""
