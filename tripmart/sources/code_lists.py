"""Default lookup data for monthly files that arrive without their own code lists."""

# Payment codes from the public yellow taxi trip records: (ID, label, category).
STANDARD_PAYMENT_CODES = [
    (1, "Credit card", "Electronic"),
    (2, "Cash", "Cash"),
    (3, "No charge", "Other"),
    (4, "Dispute", "Other"),
    (5, "Unknown", "Other"),
    (6, "Voided trip", "Other"),
]

# Meter vendors from the same dataset: (ID, name, service type).
STANDARD_VENDOR_CODES = [
    (1, "Creative Mobile Technologies", "Yellow Taxi"),
    (2, "VeriFone Inc.", "Yellow Taxi"),
]

STANDARD_CODE_LISTS = {
    "payment_codes": STANDARD_PAYMENT_CODES,
    "vendor_codes": STANDARD_VENDOR_CODES,
}
