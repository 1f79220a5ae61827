"""Business report and dashboard pages. All metrics come from the marts."""
