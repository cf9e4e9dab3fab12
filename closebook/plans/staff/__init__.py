"""Employee history, the reporting hierarchy and the pay review grid."""
