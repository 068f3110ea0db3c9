"""Game metadata extracted from store documents: text, requirements, labels, offers, ratings and prices."""
