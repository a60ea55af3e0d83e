"""Back-office analytics for a manufacturer, on PySpark: a sales and stock warehouse, and maintenance planning."""

__version__ = "0.1.0"
