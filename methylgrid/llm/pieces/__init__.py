"""Unigram models over a SentencePiece vocabulary: Viterbi segmentation and marginal likelihood."""
