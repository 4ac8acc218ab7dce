"""Reports and warehouse jobs composed from the operators."""
