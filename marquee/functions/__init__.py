"""Column functions: message frames, the flat-record Avro codec and text rules."""
