"""Keyed jobs defined once, and the named queries built from them."""
