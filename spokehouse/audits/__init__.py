"""Cross-row and cross-table audits for issues the declarative quality checks cannot detect."""
