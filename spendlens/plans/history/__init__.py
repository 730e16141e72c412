"""Update stored tables as rows are restated and plans are revised, and track the change history."""
