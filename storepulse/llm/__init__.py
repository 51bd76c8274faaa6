"""Text jobs for training corpora: deduplication, filtering, mixing, token files and archives."""
