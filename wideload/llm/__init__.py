"""Operators that prepare text corpora, conversations and embeddings for
training language models. Each module holds one operator with its own general
interface and the job that applies it to a whole table."""
