"""Operations that prepare a text corpus for training: filtering, de-duplication, tokenizing and packing."""
