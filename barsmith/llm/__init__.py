"""Operators that prepare text for language-model training: filtering, near-duplicate
removal, decontamination, secret and licence scans, tokenizing, sharding and chat formatting."""
