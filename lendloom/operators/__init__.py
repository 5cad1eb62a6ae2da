"""Generic DataFrame transformations, independent of the credit domain."""
