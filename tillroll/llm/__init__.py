"""Operations that turn crawled and collected text into training data."""
