"""Sources: raw post JSON from feed files or feed-line tables, batch or stream."""
