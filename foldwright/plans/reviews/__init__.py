"""Text preprocessing, sentiment models and streaming trends for customer reviews."""

from foldwright.plans.reviews.live import live_keyword_trends, live_scores
from foldwright.plans.reviews.models import (
    model_comparison,
    sentiment_model,
    telling_words,
)
from foldwright.plans.reviews.text import (
    char_vocabularies,
    complaint_tickets,
    rating_profile,
    stemmed_text,
    text_clean,
    tfidf_vectors,
    top_words,
)

__all__ = [
    "char_vocabularies",
    "complaint_tickets",
    "live_keyword_trends",
    "live_scores",
    "model_comparison",
    "rating_profile",
    "sentiment_model",
    "stemmed_text",
    "telling_words",
    "text_clean",
    "tfidf_vectors",
    "top_words",
]
