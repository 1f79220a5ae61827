"""Cross-layer reconciliation and quality gates that block a refresh on a mismatch."""
