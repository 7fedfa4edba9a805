"""Text preprocessing for language-model training: extraction, filtering, scoring, deduplication and mixing.

Each operator documents which of ``text``, ``doc_id``, ``lang``, ``source``, ``url`` and ``html`` it reads, and returns
its input with result columns added. A result column replaces an input column of the same name.
"""
