"""File exports for spreadsheets, dashboards and other downstream tools."""
