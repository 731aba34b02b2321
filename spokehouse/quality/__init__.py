"""Data quality check definitions, execution and failure handling."""
