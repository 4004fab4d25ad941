"""Generic DataFrame operators; callers supply any register-specific column names."""
