"""Writers for the lake, dimension files, warehouse tables and message topics."""
