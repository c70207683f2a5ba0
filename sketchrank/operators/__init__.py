"""Reusable DataFrame transforms, each a plain function usable with ``DataFrame.transform``."""
