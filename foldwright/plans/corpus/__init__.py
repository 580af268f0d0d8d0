"""Transliterated tablets: cleaning, mining translations and building a parallel corpus."""

from foldwright.plans.corpus.mining import (
    batch_translate,
    label_mentions,
    load_pages,
    mined_translations,
    page_quotes,
    reconstruct,
)
from foldwright.plans.corpus.texts import (
    augment,
    curriculum_stages,
    length_profile,
    sentence_align,
    sentence_split,
    subword_merges,
    text_normalize,
)

__all__ = [
    "augment",
    "batch_translate",
    "curriculum_stages",
    "label_mentions",
    "length_profile",
    "load_pages",
    "mined_translations",
    "page_quotes",
    "reconstruct",
    "sentence_align",
    "sentence_split",
    "subword_merges",
    "text_normalize",
]
