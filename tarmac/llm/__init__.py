"""Operations on text corpora: language, duplicates, quality, privacy and tokens."""
