"""DataFrame -> DataFrame transforms; each works on batch frames, most on streams too."""
