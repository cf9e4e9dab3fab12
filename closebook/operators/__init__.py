"""Generic DataFrame operators that are independent of any particular table."""
