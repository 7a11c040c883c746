"""Operators for preparing language-model training corpora: quality, language and
toxicity scores, token counts, near-duplicate detection, mixing, packing and
vector search. Each module documents its method and its treatment of odd rows."""
