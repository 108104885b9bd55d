"""Revenue reconciliation and service-operations analytics for a subscription care business."""

__version__ = "0.1.0"
