"""Campaign, lead, web traffic and email reports built from deduplicated feed records."""
