"""Reading and writing: input tables, CSV uploads, exports, scratch and versioned storage."""
