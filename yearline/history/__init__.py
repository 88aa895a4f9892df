"""History retained in bronze but overwritten in silver: revisions, vintages and code changes."""
