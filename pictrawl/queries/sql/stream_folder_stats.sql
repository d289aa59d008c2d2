WITH {{folders}}
SELECT * FROM folders
