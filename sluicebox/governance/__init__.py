"""Pipeline governance: auditing, reconciliation, SLAs, lineage and feed health."""
