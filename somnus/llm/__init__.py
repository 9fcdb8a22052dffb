"""Training-data operators: text and vector jobs over a document corpus."""
