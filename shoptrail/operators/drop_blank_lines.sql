-- Lines holding a character other than space, tab, LF, VT, FF and CR.
SELECT file_name, line_no, line FROM behavior_lines
WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]*')
