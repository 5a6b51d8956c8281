"""Readers: image file trees, the request topic, the statistics store, the label map, URL lists."""
