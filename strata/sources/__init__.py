"""Where data comes from and where it is kept: bronze readers, the delivered-file
line parser and the versioned table store."""
