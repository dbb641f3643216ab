"""Schemas for the crawl's source tables and the result tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSchema:
    """A table's name, column DDL and default maximum number of output files."""

    name: str
    ddl: str
    max_files: int | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.replace("`", "").split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def has_lists(self) -> bool:
        return any(dtype.startswith("array") for dtype in self.types.values())


@dataclass(frozen=True, kw_only=True)
class SourceTableSchema(TableSchema):
    """A source table's schema, including its name in SQL dumps and its CSV header."""

    dump_name: str
    header: str


# The nine source tables, with their columns in dump order.
GAMES = SourceTableSchema(
    "games",
    "steamid bigint, appid bigint, playtime_2weeks bigint, playtime_forever bigint, "
    "dateretrieved timestamp_ntz",
    max_files=5,
    dump_name="Games",
    header="steamid,appid,playtime_2weeks,playtime_forever,dateretrieved",
)
PROFILES = SourceTableSchema(
    "player_summaries",
    "steamid bigint, personaname string, profileurl string, avatar string, avatarmedium string, "
    "avatarfull string, personastate int, communityvisibilitystate int, profilestate int, "
    "lastlogoff timestamp_ntz, commentpermission int, realname string, primaryclanid bigint, "
    "timecreated string, gameid string, gameserverip string, gameextrainfo string, "
    "cityid bigint, loccountrycode string, locstatecode string, loccityid bigint, "
    "dateretrieved timestamp_ntz",
    max_files=10,
    dump_name="Player_Summaries",
    header="steamid,personaname,profileurl,avatar,avatarmedium,avatarfull,personastate,"
    "communityvisibilitystate,profilestate,lastlogoff,commentpermission,realname,primaryclanid,"
    "timecreated,gameid,gameserverip,gameextrainfo,cityid,loccountrycode,locstatecode,loccityid,"
    "dateretrieved",
)
MEMBERSHIPS = SourceTableSchema(
    "group_memberships",
    "steamid bigint, groupid bigint, dateretrieved timestamp_ntz",
    max_files=4,
    dump_name="Groups",
    header="steamid,groupid,dateretrieved",
)
FRIENDS = SourceTableSchema(
    "friends",
    "steamid_a bigint, steamid_b bigint, relationship string, friend_since timestamp_ntz, "
    "dateretrieved timestamp_ntz, lcctag string",
    max_files=36,
    dump_name="Friends",
    header="steamid_a,steamid_b,relationship,friend_since,dateretrieved,LccTag",
)
APPS = SourceTableSchema(
    "app_id_info",
    "appid bigint, title string, app_type string, price string, release_date timestamp_ntz, "
    "rating int, required_age int, is_multiplayer int",
    max_files=1,
    dump_name="App_ID_Info",
    header="appid,Title,Type,Price,Release_Date,Rating,Required_Age,Is_Multiplayer",
)
GENRES = SourceTableSchema(
    "games_genres",
    "appid bigint, genre string",
    max_files=1,
    dump_name="Games_Genres",
    header="appid,Genre",
)
DEVELOPERS = SourceTableSchema(
    "games_developers",
    "appid bigint, developer string",
    max_files=1,
    dump_name="Games_Developers",
    header="appid,Developer",
)
PUBLISHERS = SourceTableSchema(
    "games_publishers",
    "appid bigint, publisher string",
    max_files=1,
    dump_name="Games_Publishers",
    header="appid,Publisher",
)
ACHIEVEMENTS = SourceTableSchema(
    "achievement_percentages",
    "appid bigint, achievement_name string, percentage double",
    max_files=1,
    dump_name="Achievement_Percentages",
    header="appid,Name,Percentage",
)
SOURCE_TABLES = (
    GAMES,
    PROFILES,
    MEMBERSHIPS,
    FRIENDS,
    APPS,
    GENRES,
    DEVELOPERS,
    PUBLISHERS,
    ACHIEVEMENTS,
)

# The source tables that the eight result tables are built from.
VALUATION_INPUTS = (GAMES, APPS, PROFILES, GENRES, MEMBERSHIPS)

# PROFILES keeps timecreated as a raw string, from which the account table parses its date.
# This variant declares it as timestamp_ntz, like the other timestamp columns.
TYPED_PROFILES = replace(
    PROFILES,
    ddl=PROFILES.ddl.replace("timecreated string", "timecreated timestamp_ntz"),
)

# Text files stored as tables, one row per line.
_LINES_DDL = "line_id bigint, source_table string, file_name string, line_text string"
DUMP_LINES = TableSchema("dump_lines", _LINES_DDL)
CSV_LINES = TableSchema("csv_lines", _LINES_DDL)

# The standard Steam store genres. With spaces removed, these are the count column names of
# PlayerGamesAndGenres, in this order.
DEFAULT_GENRES = (
    "Accounting",
    "Action",
    "Adventure",
    "Animation & Modeling",
    "Audio Production",
    "Casual",
    "Design & Illustration",
    "Early Access",
    "Education",
    "Free to Play",
    "Indie",
    "Massively Multiplayer",
    "Photo Editing",
    "RPG",
    "Racing",
    "Simulation",
    "Software Training",
    "Sports",
    "Strategy",
    "Utilities",
    "Video Production",
    "Web Publishing",
)
GENRE_COLUMNS = tuple(genre.replace(" ", "") for genre in DEFAULT_GENRES)

# The eight result tables.
NET_WORTH = TableSchema(
    "PlayerNetWorth",
    "steamid bigint, NumberOfGames bigint, NetWorth decimal(18,2)",
    max_files=1,
)
NET_WORTH_SUMMARY = TableSchema(
    "PlayerNetWorthSum",
    "summary string, NumberOfGames double, NetWorth double",
    max_files=1,
)
ACCOUNTS = TableSchema(
    "PlayerAccountData",
    "steamid bigint, timecreated date, NumberOfGamesOwned bigint, NetWorth decimal(18,2), "
    "TotalPlayTime bigint",
)
GAMES_AND_GENRES = TableSchema(
    "PlayerGamesAndGenres",
    "steamid bigint, NumberOfGamesOwned bigint, Games array<bigint>, "
    + ", ".join(f"`{genre}` bigint" for genre in GENRE_COLUMNS),
    max_files=5,
)
GROUP_STATISTICS = TableSchema(
    "GroupPlayerStatistics",
    "groupid bigint, NumberOfMembers bigint, AverageMemberNetWorth double, "
    "NetWorthOfGroup decimal(38,2), AverageNumberOfGames double, TotalNumberOfGames bigint, "
    "AverageTotalPlayTime double, TotalPlayTime bigint",
    max_files=10,
)
USERS = TableSchema(
    "UsersNumberOfGroups",
    "steamid bigint, NumberOfGroups bigint, NumberOfGamesOwned bigint, TotalPlayTime bigint, "
    "NetWorth decimal(18,2)",
    max_files=10,
)
GROUP_MEMBERS = TableSchema(
    "GroupsPlayers",
    "groupid bigint, Members array<bigint>, NumberOfMembers bigint",
    max_files=10,
)
PLAYER_GROUPS = TableSchema(
    "PlayersGroups",
    "steamid bigint, groups array<bigint>, NumberOfGroups bigint",
    max_files=10,
)
RESULT_TABLES = (
    NET_WORTH,
    NET_WORTH_SUMMARY,
    ACCOUNTS,
    GAMES_AND_GENRES,
    GROUP_STATISTICS,
    USERS,
    GROUP_MEMBERS,
    PLAYER_GROUPS,
)

# Player totals computed directly from a legacy export.
EXPORT_NET_WORTH = TableSchema(
    "ExportNetWorth", f"{NET_WORTH.ddl}, TotalPlayTime bigint"
)
