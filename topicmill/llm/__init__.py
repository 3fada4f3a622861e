"""Prepare training text for language models: filter, deduplicate, decontaminate, mix and audit.

Nothing else in the library depends on this subpackage.
"""
