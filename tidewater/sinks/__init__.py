"""Writers: typed tables, appends, CSV and text files, search documents."""
