"""Jobs that turn a text corpus into training data: filtering, near-duplicate
removal, benchmark decontamination, tokenisation, packing and chat formatting."""
