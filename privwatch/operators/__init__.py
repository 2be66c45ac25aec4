"""The audit reports, one module per area, and the role-hierarchy operators."""
