"""Distributed inference through a caller-supplied language model client."""
