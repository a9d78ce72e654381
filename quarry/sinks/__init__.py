"""Writers with exact control of format, delimiter, null tokens, codec and file count."""
