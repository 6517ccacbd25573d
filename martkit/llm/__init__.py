"""Prepare text for language-model training: extract, filter, deduplicate, score and mix."""

from martkit.session import register_module_by_value

register_module_by_value(__name__)
