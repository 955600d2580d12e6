"""Word and token counts over the input feeds."""
