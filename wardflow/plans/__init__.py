"""Report and analytics plans built from the operators."""
