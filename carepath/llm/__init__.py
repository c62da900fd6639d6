"""Operations on text corpora for training language models, each a DataFrame step."""
