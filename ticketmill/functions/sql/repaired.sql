-- A text with its garbled punctuation restored, and stripped.
SELECT ${stripped(mended)}
FROM (
    SELECT ($1)
        .replace(chr(226) || chr(128) || chr(147), chr(8211))
        .replace(chr(226) || chr(128) || chr(148), chr(8212))
        .replace(chr(226) || chr(128) || chr(153), chr(8217))
        .replace(chr(226) || chr(128) || chr(156), chr(8220))
        .replace(chr(226) || chr(128) || chr(157), chr(8221))
        .replace(chr(0), '')
        .regexp_replace('\x{E2}\x{80}[^\n]', chr(8212), 'g') AS mended
)
