"""DuckDB reference SQL for the wiki dump scan."""

PAGE_BLOCKS = """
SELECT dump_file, '<page>' || split_part(record, '</page>', 1) || '</page>' AS page_xml
FROM (SELECT dump_file, unnest(string_split(chunk_xml, '<page>')[2:]) AS record FROM wiki_dump)
WHERE contains(record, '</page>')
"""
