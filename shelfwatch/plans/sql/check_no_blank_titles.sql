SELECT book_key, book_title FROM dim_bk
WHERE trim(book_title, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = ''
