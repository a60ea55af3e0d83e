"""Classification of ERP document type codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

# Type codes for orders, invoices, delivery notes and incoming supplier documents.
ORDERS = ("OC", "OF", "OR", "OX")
INVOICES = ("FA", "FB", "FI")
DELIVERY_NOTES = ("DD", "DT")
INCOMING = ("AI", "AF", "NA")

# Fiscal class and direction labels. Invoices have no direction, and incoming documents have no fiscal class.
FISCAL_CLASSES = {"ORDINE": ORDERS, "FATTURA": INVOICES, "DDT": DELIVERY_NOTES}
DIRECTIONS = {"OUT": ORDERS + DELIVERY_NOTES, "IN": INCOMING}
OTHER_FISCAL_CLASS = "ALTRO"
OTHER_DIRECTION = "OTHER"


def is_type(normalized_type: str, codes: tuple[str, ...]) -> Column:
    """True when the column, a type code normalized by `build_join_key`, is one of `codes`."""
    return expr(f"{normalized_type} IN ({', '.join(map(repr, codes))})")


def classify_document_type(normalized_type: str) -> dict[str, Column]:
    """Return the fiscal class, direction and class flags for a normalized type code, keyed by column name."""

    def map_to_label(
        codes_by_label: dict[str, tuple[str, ...]], default: str
    ) -> Column:
        matches = [
            when(is_type(normalized_type, codes), label)
            for label, codes in codes_by_label.items()
        ]
        return coalesce(*matches, lit(default))

    return {
        "tipo_fiscale": map_to_label(FISCAL_CLASSES, OTHER_FISCAL_CLASS),
        "direction": map_to_label(DIRECTIONS, OTHER_DIRECTION),
        "is_order": is_type(normalized_type, ORDERS).cast("tinyint"),
        "is_invoice": is_type(normalized_type, INVOICES).cast("tinyint"),
        "is_ddt": is_type(normalized_type, DELIVERY_NOTES).cast("tinyint"),
    }
