"""The literacy lake: extracts, Silver and Gold tables, analyses and layer jobs."""
