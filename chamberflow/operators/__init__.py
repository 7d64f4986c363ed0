"""DataFrame operators: run detection, numbering, interval cuts and summaries."""
